"""Readers that turn raw inputs into typed DataFrames, in batch or as streams."""
