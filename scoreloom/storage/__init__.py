"""Output storage: text folders, versioned tables and shared scratch space."""
