"""Models trained on the feeds: miskeyed rows, column roles, prices and fault profiles."""
