"""Storage layer: tables with atomic commits, and shared scratch space."""
