"""Decode messages from the stored topics into readings, and encode readings back into messages."""
