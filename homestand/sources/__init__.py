"""Reading and writing season files, input tables and stored results."""
