"""The intrusion classifier: neural network, serialization and data-parallel training."""
