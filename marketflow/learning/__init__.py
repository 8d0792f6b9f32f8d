"""Models trained on orders and the catalog. Each can be saved, loaded and applied."""
