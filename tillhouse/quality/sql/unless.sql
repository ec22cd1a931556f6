-- The name $1, unless condition $2 is true
IF($2, NULL, $1)
