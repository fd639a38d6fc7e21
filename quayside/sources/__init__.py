"""Readers that turn raw tables into typed rows."""
