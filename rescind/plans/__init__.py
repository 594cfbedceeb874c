"""Report plans: the seven reports, publishing, reconciliation and runs that write."""
