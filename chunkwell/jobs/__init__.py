"""Jobs that operate on a store. Each job commits its writes atomically."""
