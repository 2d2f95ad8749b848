"""Report definitions: query plans over the input tables that do not write any output."""
