"""Access control: directory membership, authorization checks, warehouse grants and their audits."""
