"""Reading the panel, configuration tables and partner extracts; staging and publishing."""
