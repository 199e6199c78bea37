"""sources of feedloom."""
