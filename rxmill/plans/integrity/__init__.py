"""Table constraint checks across all subject areas."""
