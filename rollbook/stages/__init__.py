"""Pipeline stages of the node panel, each implemented as a DataFrame transformation."""
