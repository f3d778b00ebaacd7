SELECT * FROM current_acc
