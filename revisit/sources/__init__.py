"""Storage layer: warehouse inputs, output tables, stored models and scratch space."""
