SELECT * FROM teachers WHERE phone_no = (SELECT arg_min(phone_no, teacher_no) FROM teachers)
