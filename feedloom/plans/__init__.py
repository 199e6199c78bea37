"""plans of feedloom."""
