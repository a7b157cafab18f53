"""Reading inputs and value sets, and storing results."""
