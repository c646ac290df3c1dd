SELECT *, if(layer = 'silver', 1, 2) AS attempt FROM layer_contents
