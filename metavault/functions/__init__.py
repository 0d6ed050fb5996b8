"""Column functions: definition rewriting, SQL text quoting and comparison normalisation."""
