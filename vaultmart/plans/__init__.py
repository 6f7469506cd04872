"""End-to-end pipelines that run the warehouse layers in order."""
