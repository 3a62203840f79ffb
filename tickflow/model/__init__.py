"""The price model: network computations, model storage, and distributed scoring and training."""
