"""DataFrame operators on the contact graph."""
