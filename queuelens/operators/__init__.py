"""DataFrame -> DataFrame operators over responses, snapshots and reports."""
