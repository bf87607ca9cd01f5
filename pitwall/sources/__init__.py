"""Reading and writing feeds, seeds, landed slices and exports."""
