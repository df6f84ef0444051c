"""DataFrame-to-DataFrame steps of curation, matching, reply parsing and sessions."""
