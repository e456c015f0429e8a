"""DataFrame operators over a :class:`roomwise.model.Tables` bundle."""
