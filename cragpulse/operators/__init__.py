"""DataFrame-to-DataFrame operators over readings, payloads and catalogues."""
