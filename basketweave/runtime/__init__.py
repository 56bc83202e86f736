"""Sessions, shared folders, checkpoints and size-checked broadcasts."""
