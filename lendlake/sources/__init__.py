"""Reading source tables and delivered files; the layered table store."""
