SELECT owner, child FROM ({placed_below}) WHERE owner_rank > 1
