"""Medical claims pipeline, from raw submissions to paid revenue."""
