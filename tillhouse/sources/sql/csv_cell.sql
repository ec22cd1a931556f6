-- The cell of a line that stands under the header name $1
nullif(line.cells[list_position(head.cells, $1)], '')
