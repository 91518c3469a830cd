SELECT owner, child FROM ({subtree_pairs})
EXCEPT
SELECT owner, child FROM ({breakaway_members})
