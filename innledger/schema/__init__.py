"""Table specs. Each spec defines how its table is read, validated and loaded."""
