"""Preparing web text for language-model training: one module per operation."""
