"""operators of feedloom."""
