"""Models trained on the stored posts and listings."""
