"""Spatial analysis of stations and temperatures."""
