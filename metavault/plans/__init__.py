"""Plans and pipelines: restore and teardown plan tables, backup and comparison pipelines."""
