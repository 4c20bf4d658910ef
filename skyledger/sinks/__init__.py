"""Output sinks: directories, SQL tables, document stores and custom writers."""
