"""Lazy DataFrame transformations used to build the three data marts."""
