"""DataFrame-to-DataFrame operators over dictionaries, entities, records and catalogs."""
