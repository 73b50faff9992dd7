"""Platform monitoring metrics computed from logs, run history, polls and the object store."""
