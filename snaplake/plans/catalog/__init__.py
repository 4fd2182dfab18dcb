"""Maintain a catalog of each zone's tables as their schemas and partitions evolve."""
