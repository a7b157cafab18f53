"""Reports and models built on the data marts."""
