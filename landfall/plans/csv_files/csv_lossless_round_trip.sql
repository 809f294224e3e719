SELECT * FROM memos
