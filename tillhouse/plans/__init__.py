"""End-to-end jobs that span all layers, from the sources to the marts."""
