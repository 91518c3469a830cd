SELECT owner, child, distance FROM ({link_walks}) WHERE link_type = 'sponsor' AND owner <> child
