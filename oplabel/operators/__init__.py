"""DataFrame-to-DataFrame operators over a catalog and an audit log."""
