"""Build, refresh and serve the six analytical data marts."""
