"""Synthetic data generation and fidelity evaluation against real data."""
