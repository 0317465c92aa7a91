"""Reading and writing the stored datasets: bronze landings, layer tables,
run state and the quality report."""
