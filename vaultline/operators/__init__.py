"""Vault operators: DataFrame -> DataFrame transformations."""
