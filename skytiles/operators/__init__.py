"""DataFrame operators: grid fitting, assignment to blocks, counts, splitting, pair searches."""
