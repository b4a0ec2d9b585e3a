"""Construction and analysis of the multilayer social network, keyed by dense person ids."""
