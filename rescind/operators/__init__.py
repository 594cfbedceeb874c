"""DataFrame operators: reason rules, daily aggregates, windows, merge of the change feed."""
