"""JSON documents published for downstream systems."""
