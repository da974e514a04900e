"""Reading source tables and release files; writing the store and exports."""
