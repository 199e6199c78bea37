"""streaming of feedloom."""
