"""DataFrame -> DataFrame operators over positions, statistics and messages."""
