"""DataFrame transformations shared by the streaming jobs and the batch plans."""
