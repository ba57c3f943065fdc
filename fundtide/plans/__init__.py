"""The study's analysis logic, expressed as DataFrame transformations."""
