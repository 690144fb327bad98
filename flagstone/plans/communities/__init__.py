"""Community crime: missing-value sentinel profile, rankings and correlations."""
