"""Writers that never overwrite or delete data, so they are safe to interrupt and rerun."""
