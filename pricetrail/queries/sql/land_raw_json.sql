SELECT * FROM ${struct_field}
